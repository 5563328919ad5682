"""Result tables maintained incrementally by Structured Streaming.

Refilings and corrections can arrive years late and must still be applied, so these streams use no watermark.
State size is bounded by the number of result keys instead.
"""
