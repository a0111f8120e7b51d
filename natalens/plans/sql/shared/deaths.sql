SELECT * EXCLUDE (kept) FROM ${classified_certificates} WHERE kept
