"""Jobs composed from the operators: loads, marts, the report and its files."""
