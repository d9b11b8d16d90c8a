"""Jobs: compositions of operators with their inputs and outputs."""
