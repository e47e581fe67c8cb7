"""Business vocabulary and reusable column expressions."""
