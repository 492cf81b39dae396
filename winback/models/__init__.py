"""Machine learning counterparts of the business rules."""
