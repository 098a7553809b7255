"""Jobs that profile census data and predict income from it."""
