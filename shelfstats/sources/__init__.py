"""Schemas, table readers, response flatteners, exports and writers."""
