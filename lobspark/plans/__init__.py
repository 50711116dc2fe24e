"""Jobs composed from the sources, functions and operators."""
