import os

# The reference implementations in these tests multiply small matrices, where multithreading only adds overhead.
os.environ.setdefault("OMP_NUM_THREADS", "1")
