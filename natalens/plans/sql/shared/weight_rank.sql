list_position(['< 1500 g', '1500 a 1999 g', '2000 a 2499 g', '≥ 2500 g', 'Sem informação'], faixa_de_peso)
