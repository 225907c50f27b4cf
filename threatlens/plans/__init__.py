"""Jobs: complete plans over a deployment's tables.

Each job takes a session and the folder holding the tables, plus optional
parameters. Instants left unset are derived from the data: reports run at the
end of the stored history, detectors at their busiest detection tick.
"""
