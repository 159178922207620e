"""DataFrame -> DataFrame operators over the lending book, exports and statements."""
