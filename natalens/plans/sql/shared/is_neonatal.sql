tipo_do_obito IN ('Neonatais precoces', 'Neonatais tardios')
