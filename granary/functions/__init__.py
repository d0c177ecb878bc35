"""Column expressions: indicators, recodes, text repair, probability tails, formats."""
