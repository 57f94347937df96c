"""Split-purchase alerts kept current over a stream of arriving invoices."""
