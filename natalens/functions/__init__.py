"""Column expressions: parsing registry fields, cleaning text, classifying deaths."""
