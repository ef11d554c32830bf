"""Jobs that build the data lake layers: landing, staging, silver, gold and the refined warehouse."""
