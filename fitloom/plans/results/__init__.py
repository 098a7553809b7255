"""Jobs that build reports from logged scores, training logs and result files."""
