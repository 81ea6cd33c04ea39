"""Column functions: JSON values, camel-cased keys, components, geometry, documents."""
