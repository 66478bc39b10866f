"""Jobs that build and write the warehouse layouts and derived datasets."""
