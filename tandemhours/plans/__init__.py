"""The report's calculations, as DataFrame transformations. None of them writes output.

``entries`` -> ``overlap`` -> ``detail`` -> ``summary`` -> ``report``, with ``meetings`` joined in
at the last step.
"""
