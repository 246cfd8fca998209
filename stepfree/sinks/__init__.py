"""Writers for the layers and the SQL table over Gold."""
