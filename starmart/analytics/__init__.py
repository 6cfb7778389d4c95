"""Sales, customer, product and order analytics."""
