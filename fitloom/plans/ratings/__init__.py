"""Jobs that preprocess and predict movie ratings."""
