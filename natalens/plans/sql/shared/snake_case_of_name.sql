regexp_replace(
    trim(regexp_replace(lower(regexp_replace(
        replace(replace(translate(strip_accents(name), '''"‘’“”', ''), '%', '_percent_'), '#', '_number_'),
        '([a-z])([A-Z])', '\1_\2', 'g')), '[^a-z0-9]+', '_', 'g'), '_'),
    '^([0-9]|$)', 'x\1')
