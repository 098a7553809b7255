"""Jobs that ingest proteins of low- and medium-temperature organisms and classify them by embedding."""
