"""DataFrame -> DataFrame steps of the link job and of its reports."""
