"""Scalar expressions, built as Spark SQL strings for ``selectExpr`` and ``expr``.

Most are repeated for every feature. A SQL string needs one JVM call, whereas ``Column`` arithmetic
needs several per operator. The expressions are also kept short, with constants folded in advance,
because the JVM does not JIT-compile generated methods larger than 8,000 bytes.
"""
