"""Reports and data checks composed from the operators, one function per report."""
