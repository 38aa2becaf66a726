"""Table-level operators: typing, dimensions, fact, reports, marts, audits, period comparisons."""
