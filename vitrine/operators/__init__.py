"""Generic DataFrame operators that know nothing about the marketplace schema."""
