"""Column functions: the value rules of mapping documents and league statistics."""
