"""Descriptive statistical models of credit decisions and lenders. Not suitable for underwriting."""
