"""Security master data derived from bars: identifiers, attributes and their change history."""
