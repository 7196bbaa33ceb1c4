"""Identity resolution: link member records that belong to the same person or household."""
