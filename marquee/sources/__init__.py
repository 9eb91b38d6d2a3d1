"""Readers for raw deliveries and the versioned lake tables jobs write."""
