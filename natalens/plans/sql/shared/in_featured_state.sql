uf IN (SELECT sigla FROM ${states} WHERE estado = 'São Tervino')
