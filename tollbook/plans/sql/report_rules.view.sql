-- Billed seconds of the original reports: a minimum, then steps; the last vendor's steps round down.
SELECT * FROM (VALUES
    ('Vendor 1', 0, 6, 'up'),
    ('Vendor 2', 0, 1, 'up'),
    ('Vendor 3', 0, 60, 'up'),
    ('Vendor 4', 30, 6, 'up'),
    ('Vendor 5', 0, 30, 'down')
) AS rules (vendor, minimum, step, rounding)
