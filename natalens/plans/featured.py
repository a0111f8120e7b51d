"""Default locations for the standard reports."""

FEATURED_STATE = "São Tervino"
FEATURED_MUNICIPALITY = "Vila Brandélia"
# State containing a smaller municipality with the same name as the featured one.
NAMESAKE_STATE = "Galvínia"
