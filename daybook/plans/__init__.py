"""Jobs composed from the operators: bronze and silver loads, current state, gold and quality reports."""
