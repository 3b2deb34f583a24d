"""Reading inputs and writing layer tables, dead letters and ledgers."""
