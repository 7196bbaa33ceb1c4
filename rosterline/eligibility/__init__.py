"""Select the eligible members and spans for each recipient's feed, and explain the results."""
