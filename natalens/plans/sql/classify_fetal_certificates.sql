SELECT * EXCLUDE (sistema) FROM ${deaths} WHERE sistema = 'SIM-DOFET'
