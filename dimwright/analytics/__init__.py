"""Business analytics on account history."""
