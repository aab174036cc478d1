"""Reports over the marketplace tables, each a lazy DataFrame built from the operators."""
