"""Production settings that are not covered by operator defaults."""

# Number of folds; one is held out from training.
CLASSIFIER_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5

# Weights at the (start, end) of training, assigned to sources round-robin. They average 5, 2 and 1:
# high-weight sources dominate early in training, and low-weight sources gain share towards the end.
SOURCE_WEIGHTS = ((6.5, 3.5), (2.0, 2.0), (0.5, 1.5))

# Manual overrides for host reputation, keyed by host (including its subdomains) and path prefix.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Extracts the document ID from a page URL, e.g. 17 from https://example.org/en/17.html.
URL_DOC_ID_PATTERN = r"://[^?#]*/([0-9]{1,18})(?:\.html|/)?(?:[?#]|\z)"
