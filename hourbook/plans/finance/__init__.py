"""Finance jobs: payroll, rates and quotes, expenses, invoices, overhead and financial results."""
