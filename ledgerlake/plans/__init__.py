"""Compositions of operators: the warehouse build, the fraud report and the loader."""
