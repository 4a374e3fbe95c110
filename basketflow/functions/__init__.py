"""Column-level functions: parsing of exported text into typed values."""
