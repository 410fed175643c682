"""Reading the invoice tables and writing what the analyses produce."""
