regiao IN ('Norte', 'Nordeste', 'Centro-Oeste', 'Sudeste', 'Sul')
