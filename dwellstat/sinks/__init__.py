"""Publishing tables as immutable versions and exporting them."""
