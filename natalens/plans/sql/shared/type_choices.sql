SELECT * FROM (VALUES
    ('Fetais', 'Fetais'),
    ('Neonatais precoces', 'Neonatais precoces'),
    ('Neonatais tardios', 'Neonatais tardios'),
    ('Neonatais precoces', 'Neonatais'),
    ('Neonatais tardios', 'Neonatais'),
    ('Pós-neonatais', 'Pós-neonatais')
) AS choices(tipo_do_obito, choice)
