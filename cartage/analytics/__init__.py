"""Sales, customer, market basket, fleet and road network analytics."""
