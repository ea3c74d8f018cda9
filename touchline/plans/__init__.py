"""Jobs that transform stored pages and files into clean, published datasets."""
