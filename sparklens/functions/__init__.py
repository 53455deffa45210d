"""Column-expression helpers and small numeric kernels used by the operators."""
