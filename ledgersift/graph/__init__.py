"""Graph algorithms on the network of transfers between accounts."""
