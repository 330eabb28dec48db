"""Column expressions (``Column -> Column``) shared by the operators."""
