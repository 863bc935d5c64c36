"""Column expressions: text repair, number and date parsing, amounts and flags."""
