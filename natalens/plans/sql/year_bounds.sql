SELECT min(ano) AS first_year, max(ano) AS last_year FROM ${facts}
