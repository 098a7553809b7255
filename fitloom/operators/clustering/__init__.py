"""Distance computation, neighbour search and clustering for points."""
