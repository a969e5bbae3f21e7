"""DataFrame -> DataFrame operators for keyed readings and text."""
