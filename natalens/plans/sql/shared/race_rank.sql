list_position(['Branca', 'Preta', 'Amarela', 'Parda', 'Indígena', 'Ignorado'], racacor)
