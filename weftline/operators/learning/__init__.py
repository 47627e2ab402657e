"""Machine learning on text, pairs and links. Models are either tables or small and fixed-size."""
