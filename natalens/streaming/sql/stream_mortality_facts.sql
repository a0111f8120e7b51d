SELECT * FROM ${facts}
