"""Reading the warehouse tables and writing catalog tables."""
