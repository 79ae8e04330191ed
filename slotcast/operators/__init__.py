"""Table operators: fitted lookups and the joins that attach them."""
