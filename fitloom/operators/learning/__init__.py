"""Design matrices and the classifiers that are fitted on them."""
