"""Golden test data: fifteen report lines and the four standard outputs, computed by hand."""

from milepost.parameters import SpeedCheck

INPUT_LINES = """\
0,1,60,0,1,0,10,52800
30,1,61,0,4,0,10,55000
40,2,90,1,2,0,10,53000
60,1,65,0,4,0,11,58100
70,2,95,1,4,0,12,63400
100,3,80,0,4,1,10,57000
200,4,60,0,1,0,11,59000
300,5,99,0,1,0,13,69000
400,6,99,0,1,0,9,48000
3599,7,90,2,4,1,10,54000
3600,1,70,1,4,0,10,53500
3630,1,73,0,1,0,10,56000
7200,8,20,0,0,0,10,53000
35999,9,50,3,1,1,10,54000
36000,10,40,2,4,0,10,55000""".splitlines()

SPEED_CHECK = SpeedCheck(
    start_segment=10, end_segment=12, window_seconds=3_600, speed_limit=60
)
SEGMENT = 10

# Expressway 0 has three reports from two vehicles. Times 3599 and 3600 fall in different hours.
EXPECTED_EXITS = sorted(
    ["30,0,4,3", "70,1,4,1", "3599,2,4,1", "3600,1,4,1", "36000,2,4,1"]
)
# Vehicle 4 averages exactly 60, 5 and 6 are just outside the segment range, 3 and 7 are westbound.
EXPECTED_SPEEDERS = ["0,0,2,[ 1 - 2 ]", "3600,1,1,[ 1 ]"]
# Vehicle 1's averages of 60.5 and 71.5 are truncated.
EXPECTED_SPEEDS = sorted(
    ["1,0,60", "2,1,90", "3,0,80", "7,2,90", "1,1,71", "8,0,20", "9,3,50", "10,2,40"]
)
# Vehicles 2 and 7 tie and the earlier wins. The expressway comes from the period's first vehicle.
EXPECTED_FASTEST = sorted(["2,0,90", "10,2,40"])
