"""Reading deliveries and exported tables, and storing tables in the warehouse."""
