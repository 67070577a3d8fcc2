"""Reading the related tables with declared schemas, and writing results."""
